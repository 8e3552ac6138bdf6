"""Structured Streaming jobs that apply the batch transformations to files as they arrive.

Each job monitors an inbox folder, checkpoints under ``<warehouse>/_checkpoints`` and returns its
table. By default it processes all available files and stops; with ``pace=Pace(every="1 minute")`` it
keeps running. Files must be placed in the inbox atomically, by a move or an object-store upload.
"""
