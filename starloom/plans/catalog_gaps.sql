-- Songs with plays that no catalog record matches on title, artist and length.
WITH plays AS (SELECT song, artist, length, userId FROM listen_events WHERE page = 'NextSong'),
unmatched AS (
  SELECT * FROM plays p WHERE NOT EXISTS (
    SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length))
SELECT song, artist, count(*) AS unmatched, count(DISTINCT NULLIF(userId, '')) AS listeners,
       EXISTS (SELECT 1 FROM song_files s WHERE s.title = u.song AND s.artist_name = u.artist) AS in_catalog
FROM unmatched u GROUP BY song, artist
