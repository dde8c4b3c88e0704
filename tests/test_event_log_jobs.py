"""Update alerts and flow load against plain versions on small logs; all events are made up for the tests."""

import datetime as dt
import json
import random
import tempfile
from collections import defaultdict

from cabmeter.operators.alerts import alerts, update_facts
from cabmeter.plans.store import Location
from cabmeter.streaming.alerts import ALERTS, watch_updates

START = dt.datetime(2024, 3, 1)
SCHEMA = ("id string, timestamp timestamp, event_type string, level string, message string,"
          " origin struct<pipeline_id: string, pipeline_name: string, update_id: string, flow_name: string>, details string, error string")


def event(k, seconds, kind, details, update="u", flow=None, pipeline="p"):
    text = details if details is None or isinstance(details, str) else json.dumps({kind: details})
    return (f"e{k}", START + dt.timedelta(seconds=seconds), kind, "INFO", "", ("id", pipeline, update, flow), text, None)


def random_log(rng, n=160):
    out = []
    for k in range(n):
        update, seconds = f"u{rng.randrange(12)}", rng.randrange(9000)
        kind = rng.choice(["create_update", "update_progress", "flow_progress"])
        details = {
            "create_update": {"cause": "x", "full_refresh": False}, "update_progress": {"state": rng.choice(["RUNNING", "COMPLETED", "FAILED", "CANCELED"])},
            "flow_progress": {"status": "RUNNING", "data_quality": {"dropped_records": 1, "expectations": [
                {"name": rng.choice("ab"), "dataset": "d", "passed_records": 100, "failed_records": rng.randrange(5)} for _ in range(rng.randrange(3))]}}}[kind]
        out.append(event(k, seconds, kind, rng.choice([details] * 9 + ["{cut", None]), update))
    return out


def plain_alerts(log):
    found, by_update = {}, defaultdict(list)
    for _, at, kind, _, _, origin, details, _ in log:
        try:
            parsed = json.loads(details)[kind] if details else {}
        except ValueError:
            parsed = {}
        by_update[origin[2]].append((at, kind, parsed))
    put = lambda key, at: found.__setitem__(key, min(at, found.get(key, at)))
    for update, events in by_update.items():
        for at, kind, parsed in events:
            if kind == "update_progress" and parsed.get("state") in ("FAILED", "CANCELED"):
                put((update, parsed["state"].lower(), None), at)
            for e in parsed.get("data_quality", {}).get("expectations", []):
                if e["failed_records"] > 0.02 * (e["passed_records"] + e["failed_records"]):
                    put((update, "quality", e["name"]), at)
        created = [at for at, kind, _ in events if kind == "create_update"]
        if created:
            limit = min(created) + dt.timedelta(hours=1)
            ended = any(p.get("state") in ("COMPLETED", "FAILED", "CANCELED") and at <= limit for at, kind, p in events if kind == "update_progress")
            if not ended and any(row[1] > limit for row in log):
                put((update, "overdue", None), limit)
    return found


def as_dict(frame):
    rows = frame.collect()
    out = {(r.update_id, r.alert_kind, r.rule): r.raised_at for r in rows}
    assert len(out) == len(rows) and all(r.pipeline_name == "p" for r in rows)
    return out


def test_alerts_follow_the_log_in_any_batches(spark):
    log = random_log(random.Random(1))
    folder, location = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    seen = []
    # Two stops between updates of the alerts; some events are delivered again, and each file is a batch.
    for part in (log[:70], log[60:120] + log[:5], log[120:] + log[30:40]):
        seen += part
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        watch_updates(spark, f"{folder}/log/*.parquet", location, max_files_per_trigger=1)
        assert as_dict(spark.read.parquet(Location(location).table(ALERTS))) == plain_alerts(seen)
    assert as_dict(alerts(update_facts(spark.createDataFrame(log, SCHEMA)))) == plain_alerts(log)


def test_a_late_end_withdraws_an_overdue_alert(spark):
    log = [event(1, 0, "create_update", {}), event(2, 3601, "user_action", {}, update=None), event(3, 3600, "update_progress", {"state": "COMPLETED"})]
    kinds = lambda rows: [r.alert_kind for r in alerts(update_facts(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert (kinds(log[:1]), kinds(log[:2]), kinds(log)) == ([], ["overdue"], [])
