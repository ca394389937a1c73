"""Structured Streaming jobs that incrementally update stored tables.

Claims arrive up to 400 days late and must still be counted, so no job sets a watermark. Instead,
state is bounded by keying it on calendar period and catalogue entry, or by keeping it in the target
table itself. Results do not depend on micro-batch boundaries, arrival order or restarts.
"""
