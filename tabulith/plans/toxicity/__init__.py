"""Score comments for toxicity and audit the scores against human labels."""
