"""Tables that are updated incrementally as loads and change records arrive.

Usage may arrive months late or be restated at any time, so these streams use no watermark and
never drop late data. Every update is idempotent, which provides exactly-once results on top of
Spark's at-least-once batch delivery.
"""
