"""Account linking based on shared IP addresses and sessions."""
