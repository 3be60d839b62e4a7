"""Personal data (PII) detection using fixed patterns, plus a semi-Markov conditional random field for cases they miss."""
