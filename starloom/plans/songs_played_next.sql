-- The five songs most often played right after each song in a session.
WITH single AS (
  SELECT DISTINCT * EXCLUDE (log_file, line_no) FROM listen_events WHERE page = 'NextSong'
), followed AS (
  SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
  FROM single WHERE song IS NOT NULL AND artist IS NOT NULL
  WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, song, artist)
), counted AS (
  SELECT song, artist, next_song, next_artist, count(*) AS times FROM followed WHERE next_song IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY times DESC, next_song, next_artist) AS rank,
         times / sum(times) OVER (PARTITION BY song, artist) AS share
  FROM counted
)
SELECT song, artist, CAST(rank AS INTEGER) AS rank, next_song, next_artist, times, share FROM ranked WHERE rank <= 5
