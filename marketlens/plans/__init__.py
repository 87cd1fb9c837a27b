"""Market analyses as lazy DataFrame plans over the world tables."""
