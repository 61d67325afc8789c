"""Ready-made jobs: each reads the tables below a root folder and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds one parquet table per
name (``asset.parquet``, ``asset_exif.parquet``, ...). Jobs that write
(manifests, previews, snapshots, streaming state, store versions) write into
a fresh folder below the session's ``spark.checkpoint.dir``, which must name
a folder every executor can reach.

Export records are those of target 'all' with no extra condition; call the
operators directly for other targets or conditions.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xmpforge.operators import manifests, reconcile, records, restore, sidecars, tags
from xmpforge.operators.partitioning import positions
from xmpforge.operators.selection import live_assets as _live_assets
from xmpforge.plans import apply, planning
from xmpforge.session import materialize, shared_work_dir
from xmpforge.sources import manifest as manifest_io
from xmpforge.sources import sidecar_store
from xmpforge.sources.catalog import read_catalog, read_table, snapshot_catalog, table_path
from xmpforge.streaming import audit

# Saved manifests of the run compared with the catalog and planned from.
LATEST_MANIFEST_RUN = "manifests/run-2026-12-20/"
# Start of the re-export window of the streaming queue.
REEXPORT_SINCE = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

# Condition of the export of recent uploads; a double-quoted name is a column.
UPLOADED_SINCE = "\"createdAt\" >= '2025-10-10'"
# Condition of the export of the best photos, which looks at another table.
FIVE_STARS = 'id IN (SELECT "assetId" FROM asset_exif WHERE rating = 5)'


def _records(spark: SparkSession, root: str, with_id: bool = False) -> DataFrame:
    return records.export_records(read_catalog(spark, root), with_id=with_id)


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sidecar_file")


def _plan(spark: SparkSession, root: str) -> DataFrame:
    return planning.plan_changes(_records(spark, root, with_id=True), F.col("id"),
                                 _store(spark, root))


def _staged(spark: SparkSession, root: str) -> DataFrame:
    winners = sidecars.path_winners(_records(spark, root, with_id=True), F.col("id"))
    return sidecars.staged_merge(winners, sidecars.parse_store(_store(spark, root)))


# --- selection and records ------------------------------------------------------

def export_records(spark: SparkSession, root: str) -> DataFrame:
    """The export records of every live asset with metadata (the manifest rows)."""
    return _records(spark, root)


def export_records_known(spark: SparkSession, root: str) -> DataFrame:
    """The export's default: only assets whose catalog row names a sidecar path."""
    return records.export_records(read_catalog(spark, root), target="known").withColumnRenamed(
        "XMP:OffsetTimeOriginal", "XMP_OffsetTimeOriginal")


def export_records_filtered(spark: SparkSession, root: str) -> DataFrame:
    """The export of assets uploaded since ``UPLOADED_SINCE``, by a condition over asset columns."""
    return records.export_records(read_catalog(spark, root), condition=UPLOADED_SINCE).withColumnRenamed(
        "XMP:OffsetTimeOriginal", "XMP_OffsetTimeOriginal")


def export_records_subquery(spark: SparkSession, root: str) -> DataFrame:
    """The export of five-star photos: the condition ``FIVE_STARS`` looks them up in the EXIF table."""
    return records.export_records(read_catalog(spark, root), condition=FIVE_STARS).withColumnRenamed(
        "XMP:OffsetTimeOriginal", "XMP_OffsetTimeOriginal")


def incremental_export(spark: SparkSession, root: str) -> DataFrame:
    """The present records of assets that the change log says changed since ``REEXPORT_SINCE``."""
    catalog = read_catalog(spark, root)
    changed = audit.changed_assets(catalog.asset, read_table(spark, root, "asset_audit"), REEXPORT_SINCE)
    return records.export_records(replace(catalog, asset=changed)).withColumnRenamed(
        "XMP:OffsetTimeOriginal", "XMP_OffsetTimeOriginal")


def live_assets(spark: SparkSession, root: str) -> DataFrame:
    return _live_assets(read_table(spark, root, "asset"))


def records_without_payload(spark: SparkSession, root: str) -> DataFrame:
    return records.records_without_payload(read_catalog(spark, root))


def sidecar_paths(spark: SparkSession, root: str) -> DataFrame:
    return records.sidecar_paths(read_table(spark, root, "asset"))


def clean_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return records.clean_descriptions(read_table(spark, root, "asset_exif"))


def unresolvable_time_zones(spark: SparkSession, root: str) -> DataFrame:
    return records.unresolvable_time_zones(read_table(spark, root, "asset_exif"))


def utc_offsets(spark: SparkSession, root: str) -> DataFrame:
    return records.utc_offsets(read_table(spark, root, "asset_exif"))


def local_capture_times(spark: SparkSession, root: str) -> DataFrame:
    return records.local_capture_times(read_table(spark, root, "asset_exif"))


def gps_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return records.gps_out_of_range(read_table(spark, root, "asset_exif"))


def fill_missing_gps(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates for assets without any, from the same owner's photo taken nearest in time."""
    return restore.fill_missing_gps(read_table(spark, root, "asset"), read_table(spark, root, "asset_exif"))


def restore_catalog_metadata(spark: SparkSession, root: str) -> DataFrame:
    """What the stored sidecars say about each live asset, to refill a catalog that has lost it."""
    fields = sidecars.extract_sidecar_fields(_store(spark, root).where("size > 0"))
    return restore.restore_catalog_metadata(read_table(spark, root, "asset"), fields)


def xmp_dates(spark: SparkSession, root: str) -> DataFrame:
    return records.xmp_dates(_records(spark, root))


def xmp_gps(spark: SparkSession, root: str) -> DataFrame:
    return records.xmp_gps(_records(spark, root))


def export_stats_per_owner(spark: SparkSession, root: str) -> DataFrame:
    return records.export_stats_per_owner(read_catalog(spark, root))


# --- tags -------------------------------------------------------------------------

def _tag_inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "asset"), read_table(spark, root, "tag_asset"),
            read_table(spark, root, "tag"))


def asset_tag_values(spark: SparkSession, root: str) -> DataFrame:
    return tags.asset_tag_values(*_tag_inputs(spark, root))


def tag_lists(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_lists(*_tag_inputs(spark, root))


def repeated_tag_values(spark: SparkSession, root: str) -> DataFrame:
    return tags.repeated_tag_values(*_tag_inputs(spark, root))


def dangling_tag_links(spark: SparkSession, root: str) -> DataFrame:
    return tags.dangling_tag_links(*_tag_inputs(spark, root))


def tag_usage(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_usage(*_tag_inputs(spark, root))


def approx_tag_usage(spark: SparkSession, root: str) -> DataFrame:
    return tags.approx_tag_usage(*_tag_inputs(spark, root))


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    return tags.top_tags(*_tag_inputs(spark, root))


def tag_value_variants(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_value_variants(read_table(spark, root, "tag"))


def tag_ancestry(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_ancestry(read_table(spark, root, "tag"))


def tag_path_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_path_mismatch(read_table(spark, root, "tag"))


# --- path sets ------------------------------------------------------------------

def distinct_sidecar_paths(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.distinct_sidecar_paths(_records(spark, root))


def shared_sidecar_paths(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.shared_sidecar_paths(_records(spark, root, with_id=True))


def existing_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.existing_sidecars(_records(spark, root), _store(spark, root))


def absent_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.absent_sidecars(_records(spark, root), _store(spark, root))


def discover_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """Sidecars that exist but that the catalog doesn't know, each with its asset."""
    return reconcile.discover_sidecars(read_table(spark, root, "asset"), _store(spark, root))


def pair_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.pair_sidecars(_records(spark, root), _store(spark, root))


def working_set(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.working_set(_records(spark, root), _store(spark, root))


def directories_to_create(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.directories_to_create(_records(spark, root), _store(spark, root))


def orphan_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.orphan_sidecars(_records(spark, root), _store(spark, root))


def trashed_asset_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.trashed_asset_sidecars(read_table(spark, root, "asset"),
                                            _records(spark, root), _store(spark, root))


def restore_missing_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.restore_missing_sidecars(_records(spark, root, with_id=True),
                                              read_table(spark, root, "asset"),
                                              _store(spark, root))


def count_targets(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.count_targets(_records(spark, root), _store(spark, root))


def preview_paths(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.preview_paths(_records(spark, root))


def sample_preview(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.sample_preview(_records(spark, root))


# --- sidecar documents -------------------------------------------------------------

def extract_sidecar_fields(spark: SparkSession, root: str) -> DataFrame:
    return sidecars.extract_sidecar_fields(_store(spark, root))


def malformed_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return sidecars.malformed_sidecars(_store(spark, root))


def foreign_properties(spark: SparkSession, root: str) -> DataFrame:
    return sidecars.foreign_properties(_store(spark, root))


def render_sidecars(spark: SparkSession, root: str) -> DataFrame:
    winners = sidecars.path_winners(_records(spark, root, with_id=True), F.col("id"))
    return sidecars.render_sidecars(winners)


def merged_fields(spark: SparkSession, root: str) -> DataFrame:
    return sidecars.merged_fields(_staged(spark, root))


def merge_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return sidecars.merge_sidecars(_staged(spark, root))


def sidecar_drift(spark: SparkSession, root: str) -> DataFrame:
    return sidecars.sidecar_drift(_staged(spark, root))


def overwrite_risks(spark: SparkSession, root: str) -> DataFrame:
    """Values edited in sidecars after the catalog last changed, which an export would replace."""
    return sidecars.overwrite_risks(_staged(spark, root), _store(spark, root), read_table(spark, root, "asset"),
                                    read_table(spark, root, "asset_exif"))


def current_sidecars(spark: SparkSession, root: str) -> DataFrame:
    return sidecars.current_sidecars(_staged(spark, root))


def diff_sidecars(spark: SparkSession, root: str) -> DataFrame:
    """``(path, line_no, line)``: unified diffs of the files the plan modifies."""
    return planning.diff_sidecars(_plan(spark, root), _store(spark, root))


# --- plans -----------------------------------------------------------------------------

def sidecar_plan(spark: SparkSession, root: str) -> DataFrame:
    return planning.sidecar_plan(_plan(spark, root))


def plan_report(spark: SparkSession, root: str) -> DataFrame:
    return planning.plan_report(_plan(spark, root))


def plan_counts(spark: SparkSession, root: str) -> DataFrame:
    return planning.plan_counts(_plan(spark, root))


def plan_diff_stats(spark: SparkSession, root: str) -> DataFrame:
    """How many lines the planned changes add and remove, per action."""
    return planning.plan_diff_stats(_plan(spark, root), _store(spark, root))


def plan_errors(spark: SparkSession, root: str) -> DataFrame:
    return planning.plan_errors(_plan(spark, root))


def preview_export(spark: SparkSession, root: str) -> DataFrame:
    """Dry run against the table store; the preview tree goes below the shared folder."""
    out = shared_work_dir(spark, "preview")
    return apply.preview_export(_records(spark, root, with_id=True), F.col("id"),
                                _store(spark, root), out)


def sidecar_table_upsert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge the export into the table store below ``store_root`` and return the store.

    A store without a version starts from the stored sidecars of the source
    table, which stays as it is. Without a folder, a new store is made below
    the shared folder.
    """
    store_root = _opened_store(spark, root, store_root)
    apply.upsert_store_table(_records(spark, root, with_id=True), F.col("id"), store_root, _now())
    return sidecar_store.read_store_table(spark, store_root)


def _opened_store(spark: SparkSession, root: str, store_root: str | None) -> str:
    """The folder of a table store that has a version."""
    store_root = store_root or shared_work_dir(spark, "sidecar-store")
    if sidecar_store.current_version(store_root) is None:
        sidecar_store.commit_store_table(_store(spark, root), store_root)
    return store_root


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def export_modified_fields(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Export only fields changed since the last saved manifests, so that values edited in sidecars survive.

    The documents go into the table store below ``store_root``, as in
    ``sidecar_table_upsert``; files without a changed field stay as they are.
    Returns what each targeted sidecar holds then, and which fields were ``written``.
    """
    store_root = _opened_store(spark, root, store_root)
    store = sidecar_store.read_store_table(spark, store_root)
    winners = sidecars.modified_fields(sidecars.path_winners(_records(spark, root, with_id=True), F.col("id")),
                                       manifests.compact_manifests(_manifest(spark, root)), store)
    plan = materialize(planning.plan_winners(winners, sidecars.parse_store(store))
                       .select("path", "written", "status", "action", "content", *sidecars.FIELD_NAMES), "modified-fields")
    apply.write_planned_rows(plan.where("size(written) > 0"), store_root, _now())
    return sidecars.merged_fields(plan, "written")


# --- manifests -------------------------------------------------------------------------

def manifest_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write the JSON Lines manifest below the shared folder; return its lines."""
    out = os.path.join(shared_work_dir(spark, "manifest"), "jsonl")
    return manifest_io.write_manifest_jsonl(_records(spark, root), out)


def manifest_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Write JSON array documents of bounded size below the shared folder; return them."""
    out = os.path.join(shared_work_dir(spark, "manifest"), "arrays")
    return manifest_io.write_manifest_arrays(_records(spark, root), out)


def ordered_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Write the manifest in order of the original files' paths, to compare runs line by line."""
    recs = _records(spark, root, with_id=True)
    lines = recs.select("id", "SourceFile", manifest_io.record_object().alias("json"))
    originals = read_table(spark, root, "asset").select("id", "originalPath")
    ordered = materialize(positions(lines.join(originals, "id"), "originalPath", "id")
                          .select("position", "id", "SourceFile", "json"), "ordered-manifest")
    (ordered.repartitionByRange("position").sortWithinPartitions("position").select("json")
     .write.text(os.path.join(shared_work_dir(spark, "manifest"), "ordered")))
    return ordered


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The usable lines of all saved manifests as typed records."""
    return _manifest(spark, root).withColumnRenamed("XMP:OffsetTimeOriginal", "XMP_OffsetTimeOriginal")


def compact_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Merge all saved manifests into one with each path's newest record; write it as JSON Lines."""
    newest = materialize(manifests.compact_manifests(_manifest(spark, root)), "compact-manifest")
    manifest_io.record_json(newest).select("json").write.text(
        os.path.join(shared_work_dir(spark, "manifest"), "compact"))
    return newest.withColumnRenamed("XMP:OffsetTimeOriginal", "XMP_OffsetTimeOriginal")


def manifest_history(spark: SparkSession, root: str) -> DataFrame:
    """How each path's exported metadata changed over the saved runs."""
    history = manifests.manifest_history(_manifest(spark, root))
    return (history.withColumn("changed", F.transform("changed", lambda n: F.translate(n, ":", "_")))
            .withColumnRenamed("XMP:OffsetTimeOriginal", "XMP_OffsetTimeOriginal"))


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest_io.read_manifest(read_table(spark, root, "manifest_line"))


def manifest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return manifest_io.manifest_rejects(read_table(spark, root, "manifest_line"))


def manifest_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return manifests.manifest_conflicts(_manifest(spark, root))


def manifest_catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    saved = manifests.latest_manifest_records(_manifest(spark, root), LATEST_MANIFEST_RUN)
    current = manifests.latest_catalog_records(_records(spark, root, with_id=True))
    return manifests.manifest_catalog_diff(saved, current)


def plan_from_manifest(spark: SparkSession, root: str) -> DataFrame:
    saved = _manifest(spark, root).filter(F.col("source").startswith(LATEST_MANIFEST_RUN))
    plan = planning.plan_changes(saved, F.struct("source", "line_no"), _store(spark, root))
    return planning.sidecar_plan(plan)


# --- catalog snapshot and change log --------------------------------------------------

def read_catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_catalog(spark, root, shared_work_dir(spark, "catalog-snapshot"))


def _audit_path(root: str) -> str:
    return table_path(root, "asset_audit")


def stream_latest_asset_state(spark: SparkSession, root: str) -> DataFrame:
    return audit.latest_asset_state(spark, _audit_path(root),
                                    shared_work_dir(spark, "latest-asset-state"))


def stream_reexport_queue(spark: SparkSession, root: str) -> DataFrame:
    latest = audit.latest_asset_state(spark, _audit_path(root),
                                      shared_work_dir(spark, "reexport-queue"))
    return audit.reexport_queue(latest, read_table(spark, root, "asset"), REEXPORT_SINCE)


def audit_events_per_day(spark: SparkSession, root: str) -> DataFrame:
    return audit.events_per_day(spark, _audit_path(root),
                                shared_work_dir(spark, "audit-events-per-day"))


def late_audit_events(spark: SparkSession, root: str) -> DataFrame:
    return audit.late_audit_events(read_table(spark, root, "asset_audit"))
