"""Input readers and fault-tolerant output storage."""
