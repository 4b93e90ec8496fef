"""Composed runs of the job and its named entry points."""
