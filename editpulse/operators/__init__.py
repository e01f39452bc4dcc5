"""DataFrame-in, DataFrame-out operators; each works on batch or streaming input where Spark allows."""
