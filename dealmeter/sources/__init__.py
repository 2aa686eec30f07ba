"""Readers for the input tables and raw JSON messages, all using explicit schemas."""
