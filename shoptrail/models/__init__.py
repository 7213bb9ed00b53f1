"""Machine learning and scoring models for sessions, users and traffic."""
