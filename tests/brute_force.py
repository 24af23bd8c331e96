"""Brute-force reference implementations used to verify the Spark jobs."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, stdev

import pyarrow as pa

from syncwatch.schemas import FEATURE_ROW
from tests.builders import make_alert, make_arrow_table, time_at, make_record


def generate_messy_records(seed: int, num_syncs: int = 150) -> list[dict]:
    """Generate a few series with gaps, duplicates, restatements, failures and edge-case counts."""
    rng = random.Random(seed)
    count_generators = {
        "a.b": lambda: rng.choice([None, -1, 0, *range(900, 1100, 7)]),
        "a_b": lambda: 7,
        "A.B": lambda: 2**40 + rng.randrange(10**9),
    }
    records = [
        make_record(time_at(days=-400), 5, "only once"),
        make_record(time_at(days=-300), 5, "a.b"),
    ]
    for table, next_count in count_generators.items():
        for _ in range(num_syncs):
            sync_time = time_at(hours=-3 * rng.randrange(num_syncs * 2))
            ingested_at = sync_time + timedelta(days=rng.choice([0, 0, 0, 1, 20]))
            status = rng.choice(["SUCCESSFUL"] * 12 + ["successful", "FAILURE", None])
            row = make_record(
                sync_time,
                next_count(),
                table,
                ingested_at=ingested_at,
                sync_status=status,
            )
            records.append(row)
    records += rng.choices(records, k=num_syncs // 5)
    rng.shuffle(records)
    return records


def facts(records: list[dict]) -> list[dict]:
    """Return the latest successful record per sync and table, sorted by series and sync time."""
    latest_by_key = {}
    for row in sorted(records, key=lambda row: (row["ingested_at"], row["record_id"])):
        if row["sync_status"] == "SUCCESSFUL":
            key = row["connector_id"], row["table_name"], row["sync_time"]
            latest_by_key[key] = row | {"rows_updated": row["rows_updated"] or 0}
    return [latest_by_key[key] for key in sorted(latest_by_key)]


def features(records: list[dict]) -> pa.Table:
    """Compute the expected feature rows for the given records."""
    rows, history_by_series = [], defaultdict(list)
    for fact in facts(records):
        history, count = (
            history_by_series[fact["connector_id"], fact["table_name"]],
            fact["rows_updated"],
        )
        row = fact | {
            f"rows_lag{n}": history[-n] if len(history) >= n else 0 for n in (1, 2, 3)
        }
        for window_size in (7, 30):
            row[f"rolling_mean_{window_size}d"] = fmean(history[-window_size:] or [0])
            row[f"rolling_std_{window_size}d"] = (
                stdev(history[-window_size:]) if len(history) > 1 else 0
            )
        previous = row["rows_lag1"]
        stddev = row["rolling_std_30d"]
        sync_time = fact["sync_time"]
        row.update(
            rows_delta=count - previous if history else 0,
            rows_pct_change=(count - previous) / previous * 100 if previous > 0 else 0,
            rolling_min_7d=min(history[-7:], default=None),
            rolling_max_7d=max(history[-7:], default=None),
            z_score=(count - row["rolling_mean_30d"]) / stddev if stddev else 0,
            day_of_week=sync_time.isoweekday() % 7 + 1,
            hour_of_day=sync_time.hour,
            is_weekend=int(sync_time.isoweekday() > 5),
            week_of_year=sync_time.isocalendar().week,
        )
        rows.append(row)
        history.append(count)
    return make_arrow_table(FEATURE_ROW, rows)


def generate_messy_candidates(seed: int, count: int = 400) -> list[dict]:
    """Generate candidates for a few keys with tied times, cooldown boundary cases and duplicates."""
    rng = random.Random(seed)
    candidates = [
        make_alert(
            time_at(-20 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])),
            rng.choice(["shop", "shop", "Shop", "crm"]),
            issue=rng.choice(["drop", "zero"]),
            severity=rng.choice(["critical", "Critical", "warning"]),
            scored_at=rng.choice([None, time_at(days=-2), time_at(days=-3)]),
            table_name=rng.choice([None, "a", "B", "é"]),
        )
        for _ in range(count)
    ]
    return candidates + rng.choices(candidates, k=count // 10)


def dispatch_rank(candidate: dict) -> tuple:
    """Return the sort key that orders candidates with the same alert key."""
    scored_at = candidate.get("scored_at")
    table = candidate.get("table_name")
    return (
        candidate["fired_at"],
        candidate["severity"] != "critical",
        -scored_at.timestamp() if scored_at else 0,
        (table is None, table),
        candidate["candidate_id"],
    )


def find_suppressing_alerts(
    candidates: list[dict], cooldown_minutes: int = 60
) -> dict[int, int | None]:
    """Map each candidate ID to the ID of the alert that suppressed it, or None if it fired."""
    suppressed_by, last_fired = {}, {}
    candidates_by_id = {
        candidate["candidate_id"]: candidate for candidate in candidates
    }
    for candidate in sorted(candidates_by_id.values(), key=dispatch_rank):
        key = candidate["connector_id"], candidate["alert_type"], candidate["issue"]
        last_alert = last_fired.get(key)
        if last_alert and candidate["fired_at"] - last_alert["fired_at"] <= timedelta(
            minutes=cooldown_minutes
        ):
            suppressed_by[candidate["candidate_id"]] = last_alert["candidate_id"]
        else:
            suppressed_by[candidate["candidate_id"]], last_fired[key] = None, candidate
    return suppressed_by
