"""Structured Streaming jobs over the landed transaction feed and the logs.

Sources are Parquet landing folders read with an explicit schema; with one
file per landing batch and ``max_files_per_trigger=1`` each micro-batch is one
landing batch, and every job also handles micro-batches that hold several.
Each job checkpoints its progress, and every micro-batch output is published
through the warehouse commit log keyed by the micro-batch id, so a restart
that replays a micro-batch replaces its output instead of adding to it.
"""
