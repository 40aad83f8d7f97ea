"""Structured Streaming over landed files: bronze ingestion exactly once,
silver and monthly revenue kept current by idempotent merges, and a
watermarked daily count. Progress lives in checkpoint folders under the
shared storage root, so a stopped job resumes where it stopped."""
