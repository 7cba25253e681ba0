"""Jobs that chain operators and publish their outputs."""
