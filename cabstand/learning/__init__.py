"""Models trained on the trip fact table: tariffs, durations, tips, demand and anomalies."""
