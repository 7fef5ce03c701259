"""Structured Streaming jobs.  Each reads a landing folder (or a glob of files)
as a file stream, keeps its progress in a checkpoint folder, and runs with an
``availableNow`` trigger: it processes every file not seen before and stops,
so a scheduler can run it repeatedly and a stopped run resumes where it left
off without loss or repeats."""
