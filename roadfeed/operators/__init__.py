"""DataFrame -> DataFrame transforms over envelopes, incidents, forecasts and cities."""
