-- The JSON texts that count as "off".
SELECT unnest(['null', 'false', '0', '-0', '0.0', '-0.0', '""'])
