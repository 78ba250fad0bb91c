"""Models fitted to market data: fair values, styles, peers, probabilities and anomalies."""
