"""Structured Streaming jobs (`jobs`) and their sources and result tables (`io`)."""
