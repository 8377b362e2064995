"""Storage I/O for trip files, the lake, job queues and exported tables."""
