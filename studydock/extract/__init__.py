"""Write paginated registry API responses to the landing zone, with a manifest per run."""
