"""Per-series models fitted inside Spark tasks: ARIMA(1,1,1), an LSTM regressor, least squares."""
