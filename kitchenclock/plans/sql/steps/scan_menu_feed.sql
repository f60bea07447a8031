SELECT *, coalesce(json_valid(response), false) AS is_json FROM menu_feed
