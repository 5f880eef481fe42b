"""Continuous versions of the savings jobs, on Structured Streaming.

Topics arrive as folders of envelope files (or Kafka, through the same
reader).  Each job takes its input folders, an output folder and a
checkpoint folder; restarting with the same checkpoint resumes from the saved
offsets and operator state.
"""
