"""Readers for configured file sources, predefined tables and strictly validated text feeds."""
