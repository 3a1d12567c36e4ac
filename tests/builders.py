"""Small landed tables built by the tests (all values are made up)."""

from starloom import schemas


def song(song_id, title, artist_id, artist_name, duration, file_path=None, record_no=0, year=2000,
         lat=None, lon=None, location=""):
    return {"song_id": song_id, "file_path": file_path or f"song_data/A/B/C/TR{song_id}.json",
            "record_no": record_no, "num_songs": 1, "artist_id": artist_id, "artist_latitude": lat,
            "artist_longitude": lon, "artist_location": location, "artist_name": artist_name, "title": title,
            "duration": duration, "year": year}


def event(log_file, line_no, ts, user="1", first="Ann", last="Lee", level="free", page="NextSong", song=None,
          artist=None, length=None, session=1, item=0, gender="F", location="Town, ST"):
    play = page == "NextSong"
    return {"log_file": log_file, "line_no": line_no, "artist": artist if play else None, "auth": "Logged In",
            "firstName": first, "gender": gender, "itemInSession": item, "lastName": last,
            "length": length if play else None, "level": level, "location": location, "method": "PUT",
            "page": page, "registration": 1.7e12, "sessionId": session, "song": song if play else None,
            "status": 200, "ts": ts, "userAgent": "agent", "userId": user}


def write_tables(spark, folder, songs=None, events=None):
    """Write the given rows as landed tables under ``folder``."""
    if songs is not None:
        rows = [tuple(r[c] for c in schemas.SONG_RECORDS.names) for r in songs]
        spark.createDataFrame(rows, schemas.SONG_RECORDS).write.mode("overwrite").parquet(f"{folder}/song_files.parquet")
    if events is not None:
        rows = [tuple(r[c] for c in schemas.LOG_RECORDS.names) for r in events]
        spark.createDataFrame(rows, schemas.LOG_RECORDS).write.mode("overwrite").parquet(f"{folder}/listen_events.parquet")
    return folder
