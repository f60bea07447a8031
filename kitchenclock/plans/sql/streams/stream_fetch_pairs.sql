WITH fetches AS ${fetch_schedules}
SELECT r.fetch_id AS rule_fetch_id, m.fetch_id AS menu_fetch_id, slug, brand, r.fetched_at AS rule_fetched_at,
    m.fetched_at AS menu_fetched_at, r.schedule = m.schedule AS agrees
FROM fetches r JOIN fetches m USING (slug, brand)
WHERE r.feed = 'rule' AND m.feed = 'menu' AND abs(epoch_us(r.fetched_at) - epoch_us(m.fetched_at)) <= 3600000000
