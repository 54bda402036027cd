"""The six collection reports, their components, print and export formats, and request handling."""
