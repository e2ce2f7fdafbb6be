"""A sequentially numbered tick stream that makes lost or duplicate rows easy to detect."""
