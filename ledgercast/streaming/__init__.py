"""Streaming jobs that incrementally update stored tables as rows arrive.

Revenue can be booked years late, so the jobs use no watermarks and never drop late data.
Each job stores its checkpoints alongside its tables and resumes from them on restart.
"""
