"""Sketch-based approximations for queries whose exact results would need much more shuffling or storage."""
