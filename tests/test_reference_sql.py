"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmpforge.operators import manifests, reconcile, records, restore, tags
from xmpforge.plans import jobs
from xmpforge.sources import catalog
from xmpforge.streaming import audit

CASES = {
    "export_records": (jobs.export_records, records.EXPORT_RECORDS_SQL),
    "live_assets": (jobs.live_assets, records.LIVE_ASSETS_SQL),
    "sidecar_paths": (jobs.sidecar_paths, records.SIDECAR_PATHS_SQL),
    "clean_descriptions": (jobs.clean_descriptions, records.CLEAN_DESCRIPTIONS_SQL),
    "records_without_payload": (jobs.records_without_payload, records.RECORDS_WITHOUT_PAYLOAD_SQL),
    "gps_out_of_range": (jobs.gps_out_of_range, records.GPS_OUT_OF_RANGE_SQL),
    "fill_missing_gps": (jobs.fill_missing_gps, restore.FILL_MISSING_GPS_SQL),
    "utc_offsets": (jobs.utc_offsets, records.UTC_OFFSETS_SQL),
    "local_capture_times": (jobs.local_capture_times, records.LOCAL_CAPTURE_TIMES_SQL),
    "unresolvable_time_zones": (jobs.unresolvable_time_zones, records.UNRESOLVABLE_TIME_ZONES_SQL),
    "xmp_gps": (jobs.xmp_gps, records.XMP_GPS_SQL),
    "xmp_dates": (jobs.xmp_dates, records.XMP_DATES_SQL),
    "export_stats_per_owner": (jobs.export_stats_per_owner, records.EXPORT_STATS_PER_OWNER_SQL),
    "distinct_sidecar_paths": (jobs.distinct_sidecar_paths, reconcile.DISTINCT_SIDECAR_PATHS_SQL),
    "shared_sidecar_paths": (jobs.shared_sidecar_paths, reconcile.SHARED_SIDECAR_PATHS_SQL),
    "existing_sidecars": (jobs.existing_sidecars, reconcile.EXISTING_SIDECARS_SQL),
    "absent_sidecars": (jobs.absent_sidecars, reconcile.ABSENT_SIDECARS_SQL),
    "pair_sidecars": (jobs.pair_sidecars, reconcile.PAIR_SIDECARS_SQL),
    "working_set": (jobs.working_set, reconcile.WORKING_SET_SQL),
    "directories_to_create": (jobs.directories_to_create, reconcile.DIRECTORIES_TO_CREATE_SQL),
    "orphan_sidecars": (jobs.orphan_sidecars, reconcile.ORPHAN_SIDECARS_SQL),
    "trashed_asset_sidecars": (jobs.trashed_asset_sidecars, reconcile.TRASHED_ASSET_SIDECARS_SQL),
    "restore_missing_sidecars": (jobs.restore_missing_sidecars,
                                 reconcile.RESTORE_MISSING_SIDECARS_SQL),
    "count_targets": (jobs.count_targets, reconcile.COUNT_TARGETS_SQL),
    "preview_paths": (jobs.preview_paths, reconcile.PREVIEW_PATHS_SQL),
    "sample_preview": (jobs.sample_preview, reconcile.SAMPLE_PREVIEW_SQL),
    "asset_tag_values": (jobs.asset_tag_values, tags.ASSET_TAG_VALUES_SQL),
    "tag_lists": (jobs.tag_lists, tags.TAG_LISTS_SQL),
    "repeated_tag_values": (jobs.repeated_tag_values, tags.REPEATED_TAG_VALUES_SQL),
    "dangling_tag_links": (jobs.dangling_tag_links, tags.DANGLING_TAG_LINKS_SQL),
    "tag_usage": (jobs.tag_usage, tags.TAG_USAGE_SQL),
    "top_tags": (jobs.top_tags, tags.TOP_TAGS_SQL),
    "tag_path_mismatch": (jobs.tag_path_mismatch, tags.TAG_PATH_MISMATCH_SQL),
    "tag_value_variants": (jobs.tag_value_variants, tags.TAG_VALUE_VARIANTS_SQL),
    "tag_ancestry": (jobs.tag_ancestry, tags.TAG_ANCESTRY_SQL),
    "late_audit_events": (jobs.late_audit_events, audit.LATE_AUDIT_EVENTS_SQL),
    "manifest_conflicts": (jobs.manifest_conflicts, manifests.MANIFEST_CONFLICTS_SQL),
    "stream_latest_asset_state": (jobs.stream_latest_asset_state,
                                  audit.STREAM_LATEST_ASSET_STATE_SQL),
    "audit_events_per_day": (jobs.audit_events_per_day, audit.AUDIT_EVENTS_PER_DAY_SQL),
    "stream_reexport_queue": (jobs.stream_reexport_queue, audit.STREAM_REEXPORT_QUEUE_SQL),
    "read_catalog_snapshot": (jobs.read_catalog_snapshot, catalog.CATALOG_SNAPSHOT_COUNTS_SQL),
}
TABLES = ("asset", "asset_exif", "tag", "tag_asset", "sidecar_file", "manifest_line",
          "asset_audit", "app_user")


def _norm(v):
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _spark_rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def _roots(data_root):
    roots = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name):
    fn, sql = CASES[name]
    for root in _roots(data_root):
        got = _spark_rows(fn(spark, root))
        want = _duck_rows(root, sql)
        assert len(got) == len(want), (root, len(got), len(want))
        assert got == want, root
