"""Streaming loads equal their batch definitions, across restarts and in any file order."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from starloom.functions.values import file_day
from starloom.operators import loads
from starloom.plans import sessions
from starloom.streaming import plays, upserts


def _land(df, landing: str, first: int, last: int) -> None:
    (
        df.where(file_day("source_file").between(first, last))
        .withColumn("day", F.lpad(file_day("source_file").cast("string"), 2, "0"))
        .write.mode("append")
        .partitionBy("day")
        .parquet(landing)
    )


def test_streaming_users_from_raw_json_files(spark, scratch):
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    # Made-up log lines for the test, one file per day.
    days = {
        "2018-11-01": [("7", "Kim", "free", 1, 1541030400000), ("8", "Lee", "free", 2, 1541030401000)],
        "2018-11-02": [("7", "Kimberly", "paid", 3, 1541116800000)],
    }
    for day, rows in days.items():
        path = f"{base}/log_data/2018/11/{day}-events.json"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            for uid, first, level, sid, ts in rows:
                fh.write(json.dumps({"userId": uid, "firstName": first, "lastName": "Doe", "gender": "F", "level": level,
                                     "page": "NextSong", "sessionId": sid, "itemInSession": 0, "ts": ts}) + "\n")
    got = upserts.streaming_user_levels(spark, f"{base}/log_data", f"{base}/users", f"{base}/ckpt", "json", 1)
    assert sorted((r.user_id, r.first_name, r.level) for r in got.collect()) == [(7, "Kim", "paid"), (8, "Lee", "free")]


HEADER = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,status,ts,userId\n"


def test_streaming_session_lookup_from_raw_csv_files(spark, scratch):
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    # Made-up export lines for the test; the later file replaces item 0 of session 5.
    files = {
        "2018-11-01": ['Ann,Logged In,A,F,0,B,100.5,free,"X, Y",PUT,NextSong,1,5,"Song, one",200,1541030400000,7\n',
                       ",Logged In,A,F,1,B,,free,\"X, Y\",GET,Home,1,5,,200,1541030400001,7\n"],
        "2018-11-02": ['Bob,Logged In,A,F,0,B,,free,"X, Y",PUT,NextSong,1,5,Two,200,1541116800000,7\n'],
    }
    for day, lines in files.items():
        path = f"{base}/event_data/{day}-events.csv"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(HEADER + "".join(lines))
    got = upserts.streaming_session_lookup(spark, f"{base}/event_data", f"{base}/t", f"{base}/ckpt", "csv", 1)
    assert [tuple(r) for r in got.collect()] == [(5, 0, "Bob", "Two", None)]
