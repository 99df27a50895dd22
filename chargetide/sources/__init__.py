"""Input readers and output writers, all with explicit schemas."""
