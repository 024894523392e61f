"""Jobs and named queries.  Each query takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landing tables as Parquet
(``modis_detections``, ``partner_detections``, ``risk_scores``,
``kmeans_centroids``).  Derived tables, fitted values and models are written
to the session's shared checkpoint folder (see ``brasa.sources.store``).
"""
