SELECT session, device, tags FROM sessions
WHERE coalesce(tags['region'] IN ('EMEA', 'AMER'), false)
  AND map_contains(tags, 'desk')
  AND NOT coalesce(contains(tags['city'], 'York'), false)
