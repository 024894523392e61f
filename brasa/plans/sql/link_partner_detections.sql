WITH {include:_partner_links}
SELECT record_ref, latitude, longitude, fire_id, distance_km FROM linked
