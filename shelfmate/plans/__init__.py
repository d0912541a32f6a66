"""Multi-step pipelines that read from input paths and persist their results."""
