SELECT unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS day,
    unnest(range(7))::INT AS day_index
