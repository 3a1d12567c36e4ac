-- The consolidated CSV: rows with an artist, eleven text columns; a missing value is written and read as ''.
SELECT coalesce(artist, '') AS artist, coalesce(firstName, '') AS firstName, coalesce(gender, '') AS gender, coalesce(itemInSession, '') AS itemInSession, coalesce(lastName, '') AS lastName, coalesce(length, '') AS length, coalesce(level, '') AS level, coalesce(location, '') AS location, coalesce(sessionId, '') AS sessionId, coalesce(song, '') AS song, coalesce(userId, '') AS userId
FROM csv_event_rows WHERE artist <> ''
