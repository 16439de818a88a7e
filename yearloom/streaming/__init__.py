"""Streaming jobs that process submissions as they arrive.

Submissions can arrive weeks late or be redelivered at any time, and none may be dropped, so these jobs set no
watermark. Their results do not depend on arrival order, batch sizes or restarts.
"""
