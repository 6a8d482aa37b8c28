"""End-to-end jobs composed from the operators: detection, discovery, refresh and publishing."""
