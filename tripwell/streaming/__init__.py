"""Update tables incrementally with Structured Streaming.

Each function returns a `DataStreamWriter`; set a trigger and start it, or pass it to
`run_available_now`. Watermarks are not used: trips arrive months late and some have timestamps
decades in the future, so any watermark would drop valid rows.
"""
