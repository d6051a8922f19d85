"""Uploads that wait for replies, across micro-batches and restarts.  All rows are made up for the test."""

import datetime as dt
import posixpath

from ledgerlake.streaming import late_replies

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
EVENTS = (
    "event_id long, source string, detail_type string, detail struct<bucket:struct<name:string>,object:struct<key:string,size:long>>, "
    "records array<struct<s3:struct<bucket:struct<name:string>,object:struct<key:string,size:long>>>>, event_time timestamp"
)
REPLIES = "s3_key string, s3_bucket string, status_code int, responded_at timestamp, response string"


def event(number, key, day):
    return (number, "aws.s3", "Object Created", ((("b",), (f"uploads/{key}", 1))), None, START + dt.timedelta(days=day))


def reply(key, day, status=200, response='{"total": ["5"]}'):
    return (f"uploads/{key}", "b", status, START + dt.timedelta(days=day), response)


def test_replies_that_come_in_any_batch(spark, scratch):
    path = {name: posixpath.join(scratch, name) for name in ("events", "replies", "log", "checkpoint")}

    def deliver(events, replies):
        """Add rows to both tables, then run the stream from its checkpoint until it has read them."""
        for rows, schema, name in ((events, EVENTS, "events"), (replies, REPLIES, "replies")):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path[name])
        streams = (spark.readStream.schema(schema).parquet(path[name]) for schema, name in ((EVENTS, "events"), (REPLIES, "replies")))
        late_replies.start_late_replies(*streams, path["log"], path["checkpoint"], "b").awaitTermination()

    def outcomes(day):
        rows = late_replies.upload_outcomes(spark, path["log"], START + dt.timedelta(days=day)).collect()
        assert len(rows) == len({r.event_id for r in rows})
        return {r.event_id: r.outcome for r in rows}

    deliver([event(1, "late", 0), event(2, "never", 0), event(3, "bad", 1)], [reply("early", 3)])
    assert outcomes(5) == {1: "waiting", 2: "waiting", 3: "waiting"}
    deliver([event(1, "late", 0)], [reply("bad", 2, 500)])  # the first upload is notified again
    deliver([event(4, "early", 2), event(5, "late", 9)], [reply("late", 8), reply("never", 31)])
    assert outcomes(20) == {1: "stored", 2: "waiting", 3: "quarantined", 4: "stored", 5: "waiting"}
    assert outcomes(40) == {1: "stored", 2: "timed_out", 3: "quarantined", 4: "stored", 5: "timed_out"}
