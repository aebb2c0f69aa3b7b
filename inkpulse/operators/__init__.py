"""DataFrame operators: views, reports, data quality, time series, graphs,
sketches, lake maintenance and models over the platform's tables."""
