"""Declared item schemas of the directory feeds (Spark DDL).

Schemas are fixed, never inferred.  Field names are matched exactly.
"""

from __future__ import annotations

_EXTENSION_ATTRIBUTES = ", ".join(f"extensionAttribute{i}: STRING" for i in range(1, 16))

USERS_ITEM = f"""
id STRING, employeeId STRING, userPrincipalName STRING, mail STRING, companyName STRING,
surname STRING, displayName STRING, jobTitle STRING, accountEnabled BOOLEAN, userType STRING,
onPremisesExtensionAttributes STRUCT<{_EXTENSION_ATTRIBUTES}>,
onPremisesSamAccountName STRING,
signInActivity STRUCT<lastSignInDateTime: STRING, lastNonInteractiveSignInDateTime: STRING,
  lastSuccessfulSignInDateTime: STRING>,
onPremisesSyncEnabled STRING
"""

PHONES_ITEM = """
id STRING, userPrincipalName STRING,
telephoneNumbers ARRAY<STRUCT<telephoneNumber: STRING, assignmentCategory: STRING>>
"""

RISKS_ITEM = """
id STRING, riskState STRING, riskLevel STRING, riskDetail STRING, riskLastUpdatedDateTime STRING
"""

_PERSON = "STRUCT<email: STRING, id: STRING, displayName: STRING>"

CAMPAIGNS_ITEM = f"""
id STRING, displayName STRING, description STRING, attackType STRING,
payloadDeliveryPlatform STRING, attackTechnique STRING, status STRING,
createdDateTime STRING, lastModifiedDateTime STRING, launchDateTime STRING,
completionDateTime STRING, isAutomated BOOLEAN, automationId STRING, durationInDays INT,
trainingSetting STRING, oAuthConsentAppDetail STRING, endUserNotificationSetting STRING,
includedAccountTarget STRING, excludedAccountTarget STRING,
createdBy {_PERSON}, lastModifiedBy {_PERSON}
"""

_TRAINING_PROPERTIES = (
    "STRUCT<contentDateTime: STRING, ipAddress: STRING, osPlatformDeviceDetails: STRING, "
    "browser: STRING, potentialScoreImpact: FLOAT>"
)

CAMPAIGN_RESULTS_ITEM = f"""
isCompromised BOOLEAN, compromisedDateTime STRING, assignedTrainingsCount INT,
completedTrainingsCount INT, inProgressTrainingsCount INT, reportedPhishDateTime STRING,
simulationUser STRUCT<userId: STRING, displayName: STRING, email: STRING>,
simulationEvents ARRAY<STRUCT<eventName: STRING, eventDateTime: STRING, ipAddress: STRING,
  osPlatformDeviceDetails: STRING, browser: STRING>>,
trainingEvents ARRAY<STRUCT<displayName: STRING, latestTrainingStatus: STRING,
  trainingAssignedProperties: {_TRAINING_PROPERTIES},
  trainingUpdatedProperties: {_TRAINING_PROPERTIES},
  trainingCompletedProperties: {_TRAINING_PROPERTIES}>>
"""


def envelope(item_ddl: str, items: str = "value") -> str:
    """Schema of one page: the item array under ``items``."""
    return f"`{items}` ARRAY<STRUCT<{item_ddl.strip()}>>"
