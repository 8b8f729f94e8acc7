"""curtailwatch: estimate the energy solar stations lose to curtailment, on Spark.

From the station log, inverter output and weather-sensor readings, the daily
job picks comparable uncurtailed days for each curtailed station, estimates
what its inverters should have generated today and publishes the shortfall.
Every step is a DataFrame transformation; see ``curtailwatch.plans.daily``.
"""

from curtailwatch.config import RunConfig

__all__ = ["RunConfig"]
