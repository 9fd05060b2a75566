"""Analytics on ingestion latency and log contents."""
