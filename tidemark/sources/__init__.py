"""Readers for live and recorded sources, and decoders for their payloads."""
