"""epilake: cleaning, repair and forecasting of public-health surveillance tables on Spark.

Layers: ``functions`` (column expressions), ``sources`` (catalog, Parquet, CSV),
``operators`` (DataFrame-to-DataFrame steps), ``models`` (ARIMA, LSTM, least squares),
``plans`` (the jobs, each a function of a session and a table folder) and ``streaming``
(the same jobs kept current from appended files).
"""
