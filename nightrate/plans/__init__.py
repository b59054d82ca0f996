"""Utilities for scalable query plans: checkpoints with size metrics, size-checked broadcasts and salted joins."""
