"""Tests for connector listings, sync histories, snapshot files and the ingestion jobs."""

import json

from syncwatch.operators import connectors, snapshots
from syncwatch.plans.ingest import refresh_connectors, run_ingest
from tests.builders import (
    NOW,
    time_at,
    connector,
    entry,
    make_df,
    make_listing_page,
    make_history_response,
    make_snapshot,
    make_snapshot_file,
    make_snapshots_df,
)
from tests.support import get_single_row, rows

# Synthetic truncated API response.
TRUNCATED_JSON = '{"data": {"items": [{"id": "half"}'
SCHEMA_TREE = {"schemas": {"public": {"tables": {"orders": {"rows_updated": 5}}}}}


def make_poll_dfs(spark, pages, responses):
    return make_df(spark, "listing_pages", pages), make_df(
        spark, "history_responses", responses
    )


def read_landed_payloads(warehouse) -> dict[str, dict]:
    files = rows(warehouse.snapshots.read(), "object_key", "payload")
    assert len(files) == len(dict(files))
    return {key: json.loads(payload) for key, payload in files}


def test_listing_keeps_duplicates_and_positions_and_skips_invalid_pages(spark):
    pages = [
        make_listing_page(
            connector("shop"),
            connector(""),
            None,
            connector("crm", group_id="x"),
            connector(),
        ),
        make_listing_page(connector("refused"), http_status=500),
        make_listing_page(body=TRUNCATED_JSON),
        make_listing_page(),
    ]
    pages_df = make_df(spark, "listing_pages", pages)

    def list_connectors(**filters):
        return rows(
            connectors.parse_connector_listings(pages_df, **filters),
            "item_pos",
            "connector_id",
        )

    assert list_connectors() == [(0, "shop"), (3, "crm"), (4, "shop")]
    assert (
        list_connectors(group_id="x")
        == list_connectors(connector_id="crm")
        == [(3, "crm")]
    )


def test_file_validation_assigns_first_matching_verdict(spark):
    # Synthetic malformed files.
    verdict_by_payload = {
        None: "empty",
        "": "empty",
        make_snapshot_file()["payload"][:-1]: "malformed",
        '{"ingested_at": "soon"}': "no_id",
        '{"ingested_at": "2025-03-10T12:00:00", "connector": {"id": "a"}}': "bad_time",
        '{"ingested_at": "2025-03-10T12:00:00Z", "connector": {"id": "a", "new": 1}}': "ok",
    }
    files_df = make_df(
        spark,
        "snapshot_files",
        [make_snapshot_file(payload=payload) for payload in verdict_by_payload],
    )
    assert (
        dict(rows(snapshots.parse_snapshot_files(files_df), "payload", "verdict"))
        == verdict_by_payload
    )


def test_hour_range_filter_is_inclusive(spark):
    files_df = make_df(
        spark,
        "snapshot_files",
        [make_snapshot_file(time=time_at(hours=n)) for n in range(-2, 3)],
    )
    filtered_df = snapshots.filter_by_hour_range(
        files_df, "2025/03/10/22", "2025/03/11/00"
    )
    assert rows(filtered_df, "modified_at") == [(time_at(hours=n),) for n in (-1, 0, 1)]
    assert rows(
        snapshots.filter_by_hour_range(files_df, "2025/03/10/23"), "modified_at"
    ) == [(NOW,)]


def test_explode_history_preserves_all_snapshots_and_entries(spark):
    records = [
        make_snapshot("a"),
        make_snapshot("b", history=[]),
        make_snapshot(history=[None, entry(orders=None)]),
    ]
    exploded_df = snapshots.explode_history(make_snapshots_df(spark, records))
    assert rows(
        exploded_df, "connector_id", "history_pos", "table_name", "rows_updated"
    ) == [
        ("a", None, None, None),
        ("b", None, None, None),
        ("shop", 0, None, None),
        ("shop", 1, "orders", None),
    ]


def test_ingest_writes_complete_payloads_and_continues_after_failure(spark, warehouse):
    shop = connector(schema='Ünï "x"\n', config={"unknown": [1, None]})
    history = [entry(orders=2) | {"note": "kept"}, None, entry("FAILURE")]
    responses = [
        make_history_response(data=history),
        make_history_response("down", http_status=500),
    ]
    listing = make_listing_page(shop, connector("down"), connector("idle"))
    report = run_ingest(warehouse, *make_poll_dfs(spark, [listing], responses))

    (line,) = report.lines
    assert (report.ok, line["total"], line["succeeded"], line["failed"]) == (
        False,
        3,
        2,
        1,
    )
    metadata = {"ingested_at": NOW.isoformat()}
    assert read_landed_payloads(warehouse) == {
        "2025/03/10/23/shop.json": metadata | {"connector": shop, "history": history},
        "2025/03/10/23/idle.json": metadata
        | {"connector": connector("idle"), "history": []},
    }


def test_later_poll_overwrites_only_its_own_files_regardless_of_run_order(
    spark, warehouse
):
    earlier_poll = time_at(-30)
    all_connectors = [connector("shop"), connector("crm", group_id="other")]
    input_dfs = make_poll_dfs(
        spark,
        [
            make_listing_page(*all_connectors, time=earlier_poll),
            make_listing_page(*all_connectors),
        ],
        [],
    )
    assert run_ingest(warehouse, *input_dfs, poll=NOW, group_id="main").ok
    for _ in range(2):
        run_ingest(warehouse, *input_dfs, poll=earlier_poll)
        ingest_times = {
            doc["connector"]["id"]: doc["ingested_at"]
            for doc in read_landed_payloads(warehouse).values()
        }
        assert ingest_times == {
            "shop": NOW.isoformat(),
            "crm": earlier_poll.isoformat(),
        }


def test_connector_dimension_upserts_only_newer_snapshots(spark, warehouse):
    last_seen = {
        "stale": time_at(days=-1),
        "never": None,
        "same": NOW,
        "retired": time_at(days=-9),
    }
    existing_records = [
        {"connector_id": connector_id, "last_seen_at": seen_at}
        for connector_id, seen_at in last_seen.items()
    ]
    warehouse.connectors.fill(make_df(spark, "connector_metadata", existing_records))
    connector_ids = ["stale", "never", "same", "new"]
    incoming_df = make_snapshots_df(
        spark,
        [make_snapshot(connector_id, paused=None) for connector_id in connector_ids],
    )

    changes_df = refresh_connectors(warehouse, incoming_df, NOW)
    actions = dict(rows(changes_df, "connector_id", "merge_action"))
    assert actions == {"stale": "updated", "never": "updated", "new": "inserted"}
    assert refresh_connectors(warehouse, incoming_df, time_at(60)).isEmpty()
    dimension_df = warehouse.connectors.read()
    assert dimension_df.count() == 5
    assert (
        get_single_row(dimension_df.filter("connector_id = 'new'"))["paused"] is False
    )
