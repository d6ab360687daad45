"""paddock: race-entry feature engineering on Spark.

Turns delivered horse-race results (one row per horse per race) into a
model-ready training table: current versions, cleaning and encoding, last-N
race history, trailing placing counts per horse and per jockey and surface,
warm-up trimming and typed CSV export.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL built-ins.
"""

__all__ = ["racing"]
