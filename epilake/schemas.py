"""Declared schemas of the surveillance tables.

Every table arrives raw, so the schemas describe the stored form, not the
cleaned one. Declaring them keeps leading zeros in codes, keeps text such as
'NA' as text, and lets CSV readers skip type inference entirely.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COUNTY_CASES = _struct(
    ("date", _S), ("county", _S), ("state", _S), ("fips", _L), ("cases", _L), ("deaths", _L))

COUNTY_POPULATION = _struct(
    ("id", _S), ("id2", _L), ("county", _S), ("state", _S), ("population_estimate_2018", _L))

PLACE_REPORTS = _struct(*[(c, _S) for c in (
    "admin2", "province_state", "country_region", "last_update", "latitude", "longitude",
    "confirmed", "active", "combined_key", "recovered", "deaths", "fips")])

HOSPITAL_BEDS = _struct(
    ("objectid", _L), ("hospital_name", _S), ("hospital_type", _S), ("hq_address", _S),
    ("hq_address1", _S), ("hq_city", _S), ("hq_state", _S), ("hq_zip_code", _S),
    ("county_name", _S), ("state_name", _S), ("state_fips", _S), ("cnty_fips", _S), ("fips", _S),
    ("num_licensed_beds", _I), ("num_staffed_beds", _I), ("num_icu_beds", _I),
    ("adult_icu_beds", _I), ("pedi_icu_beds", _D), ("bed_utilization", _D),
    ("avg_ventilator_usage", _D), ("potential_increase_in_bed_capac", _I),
    ("latitude", _D), ("longtitude", _D))

# Column order of the state testing feed; the named ones are text, the rest bigint.
_STATE_TESTING_COLUMNS = (
    "date state positive totaltestresultssource totaltestresults hospitalizedcurrently "
    "hospitalizedcumulative onventilatorcurrently lastupdateet datemodified checktimeet death "
    "hospitalized datechecked totaltestsviral positivetestsviral negativetestsviral "
    "positiveincrease negativeincrease total totaltestresultsincrease posneg dataqualitygrade "
    "deathincrease hospitalizedincrease hash commercialscore negativeregularscore negativescore "
    "positivescore score grade probablecases negative inicucumulative onventilatorcumulative "
    "recovered positivecasesviral deathconfirmed deathprobable totaltestspeopleviral "
    "totaltestspeopleantibody inicucurrently totaltestspeopleantigen positivetestspeopleantigen "
    "hospitalizeddischarged totaltestsantibody totaltestencountersviral positivetestsantibody "
    "negativetestsantibody totaltestsantigen positivetestsantigen pending "
    "positivetestspeopleantibody negativetestspeopleantibody fips").split()
_STATE_TESTING_TEXT = {"state", "totaltestresultssource", "lastupdateet", "datemodified",
                       "checktimeet", "datechecked", "dataqualitygrade", "hash", "grade"}
STATE_TESTING = _struct(*[(c, _S if c in _STATE_TESTING_TEXT else _L)
                          for c in _STATE_TESTING_COLUMNS])

_US_TESTING_COLUMNS = (
    "date states positive negative pending hospitalizedcurrently hospitalizedcumulative "
    "inicucurrently inicucumulative onventilatorcurrently onventilatorcumulative datechecked "
    "death hospitalized totaltestresults lastmodified recovered total posneg deathincrease "
    "hospitalizedincrease negativeincrease positiveincrease totaltestresultsincrease hash").split()
_US_TESTING_TEXT = {"datechecked", "lastmodified", "recovered", "hash"}
US_TESTING_DAILY = _struct(*[(c, _S if c in _US_TESTING_TEXT else _L)
                             for c in _US_TESTING_COLUMNS])

COUNTRY_CODES = _struct(
    ("country", _S), ("alpha_2_code", _S), ("alpha_3_code", _S), ("numeric_code", _L),
    ("latitude", _D), ("longitude", _D))

STATE_ABBREV = _struct(("col0", _S), ("col1", _S))

ALLOCATIONS = _struct(
    ("jurisdiction", _S), ("week_of_allocations", _S), ("_1st_dose_allocations", _S),
    ("_2nd_dose_allocations", _S))

TABLES: dict[str, T.StructType] = {
    "county_cases": COUNTY_CASES,
    "county_population": COUNTY_POPULATION,
    "place_reports": PLACE_REPORTS,
    "hospital_beds": HOSPITAL_BEDS,
    "state_testing": STATE_TESTING,
    "us_testing_daily": US_TESTING_DAILY,
    "country_codes": COUNTRY_CODES,
    "state_abbrev": STATE_ABBREV,
    "moderna_allocations": ALLOCATIONS,
    "pfizer_allocations": ALLOCATIONS,
}

# The ten tables of the surveillance database, in the order jobs report them.
TABLE_NAMES = tuple(TABLES)
