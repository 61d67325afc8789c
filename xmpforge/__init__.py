"""xmpforge: export photo-catalog metadata to XMP sidecars with Spark.

The library turns a photo catalog (assets, EXIF rows, tags and their links)
into one export record per asset, renders and merges XMP sidecar documents,
and reconciles them with the sidecars already stored, as a create / modify /
no-op / error plan that can be previewed or applied.

Every step is a plain function from DataFrames (or Columns) to DataFrames (or
Columns), so jobs compose into one lazy plan that Catalyst optimizes.

Subpackages:

* ``sources``   -- catalog, sidecar store and manifest readers and writers
* ``functions`` -- column expressions (paths, times, GPS text, XML text)
* ``operators`` -- table-level steps (selection, tags, records, sidecars)
* ``plans``     -- end-to-end jobs (plan, preview, apply, table upsert)
* ``streaming`` -- jobs over the catalog's change log read as a stream
"""

__version__ = "0.1.0"
