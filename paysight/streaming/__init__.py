"""Structured Streaming jobs that keep the dashboard's tables current.

Every job reads a folder of arriving files as a stream, keeps its progress in
a checkpoint folder (so a stopped job resumes where it left off), and writes
tables that a batch reader can open at any time.
"""
