"""A star schema of air arrivals, state demographics and temperature, built and analysed on Spark."""
