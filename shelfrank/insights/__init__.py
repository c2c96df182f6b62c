"""Shop analytics reports: user behavior, sales, and traffic volume and skew."""
