"""Models trained on clean trips.

Each model trains on an aggregate whose size does not grow with the number of trips, so training
takes a single scan and any iterations run on the aggregate.
"""
