"""Product analytics on posts, users and communities."""
