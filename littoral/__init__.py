"""Shoreline monitoring on Spark.

The package turns site lists, a satellite scene catalogue, product manifests and
decoded band rasters into water masks and land/water measurements per site and
date, in batch or with Structured Streaming, and maintains the table of stored
observations.

Sub-packages:

* ``sources``   -- readers and writers: site sheets, catalogue, manifests,
                   GeoTIFF rasters, mask messages.
* ``functions`` -- column expressions and small per-row codecs (PNG, GeoTIFF,
                   polygon clipping) used inside the operators.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs composed of operators (region chips, histories,
                   batch mask production, the weekly refresh).
* ``streaming`` -- the mask stream job and its sinks.
"""
