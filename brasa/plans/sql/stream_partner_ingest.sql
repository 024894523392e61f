WITH {include:_partner_base}
SELECT * FROM praw
