"""Sketch-based approximations for queries whose exact result would need a large shuffle."""
