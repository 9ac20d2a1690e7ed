"""Declared schemas of the raw CRM extract tables.

Each table is flat and all columns are nullable. Column names and their order
are those of the source objects, and the staging layer keeps them. The record
id is always the first column; staging renames it to the name given in
``ID_COLUMNS``.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Spark types used by the raw tables, by their SQL names.
_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(18,2)": DecimalType(18, 2),
}

# Raw column lists (name and Spark SQL type) in source order, one per table.
RAW_DDL: dict[str, str] = {
    "accounts": """
        id string, isdeleted boolean, masterrecordid string, name string, type string,
        parentid string, billingstreet string, billingcity string, billingstate string,
        billingpostalcode string, billingcountry string, billinglatitude double,
        billinglongitude double, billinggeocodeaccuracy string, shippingstreet string,
        shippingcity string, shippingstate string, shippingpostalcode string,
        shippingcountry string, shippinglatitude double, shippinglongitude double,
        shippinggeocodeaccuracy string, phone string, fax string, accountnumber string,
        website string, sic string, industry string, annualrevenue decimal(18,2),
        numberofemployees bigint, ownership string, tickersymbol string, description string,
        rating string, site string, ownerid string, createddate timestamp_ntz,
        createdbyid string, lastmodifieddate timestamp_ntz, lastmodifiedbyid string,
        systemmodstamp timestamp_ntz, lastactivitydate date, jigsaw string,
        jigsawcompanyid string, cleanstatus string, accountsource string, dunsnumber string,
        tradestyle string, naicscode string, naicsdesc string, yearstarted string,
        sicdesc string, dandbcompanyid string, operatinghoursid string,
        customerpriority__c string, sla__c string, active__c string,
        numberoflocations__c bigint, upsellopportunity__c string, slaserialnumber__c string,
        slaexpirationdate__c date""",
    "campaigns": """
        id string, isdeleted boolean, name string, parentid string, type string,
        status string, startdate date, enddate date, expectedrevenue decimal(18,2),
        budgetedcost decimal(18,2), actualcost decimal(18,2), expectedresponse double,
        numbersent bigint, isactive boolean, description string, numberofleads bigint,
        numberofconvertedleads bigint, numberofcontacts bigint, numberofresponses bigint,
        numberofopportunities bigint, numberofwonopportunities bigint,
        amountallopportunities decimal(18,2), amountwonopportunities decimal(18,2),
        hierarchynumberofleads bigint, hierarchynumberofconvertedleads bigint,
        hierarchynumberofcontacts bigint, hierarchynumberofresponses bigint,
        hierarchynumberofopportunities bigint, hierarchynumberofwonopportunities bigint,
        hierarchyamountallopportunities decimal(18,2),
        hierarchyamountwonopportunities decimal(18,2), hierarchynumbersent bigint,
        hierarchyexpectedrevenue decimal(18,2), hierarchybudgetedcost decimal(18,2),
        hierarchyactualcost decimal(18,2), ownerid string, createddate timestamp_ntz,
        createdbyid string, lastmodifieddate timestamp_ntz, lastmodifiedbyid string,
        systemmodstamp timestamp_ntz, lastactivitydate date,
        campaignmemberrecordtypeid string""",
    "support_cases": """
        id string, isdeleted boolean, masterrecordid string, casenumber string,
        contactid string, accountid string, assetid string, productid string,
        entitlementid string, sourceid string, businesshoursid string, parentid string,
        suppliedname string, suppliedemail string, suppliedphone string,
        suppliedcompany string, type string, status string, reason string, origin string,
        subject string, priority string, description string, isclosed boolean,
        closeddate timestamp_ntz, isescalated boolean, ownerid string,
        isclosedoncreate boolean, slastartdate timestamp_ntz, slaexitdate timestamp_ntz,
        isstopped boolean, stopstartdate timestamp_ntz, createddate timestamp_ntz,
        createdbyid string, lastmodifieddate timestamp_ntz, lastmodifiedbyid string,
        systemmodstamp timestamp_ntz, servicecontractid string,
        eventsprocesseddate timestamp_ntz, engineeringreqnumber__c string,
        slaviolation__c string, product__c string, potentialliability__c string""",
    "case_history": """
        id string, caseid string, ownerid string, status string,
        previousupdate timestamp_ntz, lastmodifieddate timestamp_ntz,
        lastmodifiedbyid string, isdeleted boolean, systemmodstamp timestamp_ntz""",
    "contacts": """
        id string, isdeleted boolean, masterrecordid string, accountid string,
        salutation string, firstname string, lastname string, otherstreet string,
        othercity string, otherstate string, otherpostalcode string, othercountry string,
        otherlatitude double, otherlongitude double, othergeocodeaccuracy string,
        mailingstreet string, mailingcity string, mailingstate string,
        mailingpostalcode string, mailingcountry string, mailinglatitude double,
        mailinglongitude double, mailinggeocodeaccuracy string, phone string, fax string,
        mobilephone string, homephone string, otherphone string, assistantphone string,
        reportstoid string, email string, title string, department string,
        assistantname string, leadsource string, birthdate date, description string,
        ownerid string, hasoptedoutofemail boolean, hasoptedoutoffax boolean,
        donotcall boolean, createddate timestamp_ntz, createdbyid string,
        lastmodifieddate timestamp_ntz, lastmodifiedbyid string,
        systemmodstamp timestamp_ntz, lastactivitydate date,
        lastcurequestdate timestamp_ntz, lastcuupdatedate timestamp_ntz,
        emailbouncedreason string, emailbounceddate timestamp_ntz, jigsaw string,
        jigsawcontactid string, cleanstatus string, individualid string, pronouns string,
        genderidentity string, level__c string, languages__c string""",
    "leads": """
        id string, isdeleted boolean, masterrecordid string, salutation string,
        firstname string, lastname string, title string, company string, street string,
        city string, state string, postalcode string, country string, latitude double,
        longitude double, geocodeaccuracy string, phone string, mobilephone string,
        fax string, email string, website string, description string, leadsource string,
        status string, industry string, rating string, annualrevenue decimal(18,2),
        numberofemployees bigint, ownerid string, hasoptedoutofemail boolean,
        isconverted boolean, converteddate date, convertedaccountid string,
        convertedcontactid string, convertedopportunityid string, isunreadbyowner boolean,
        createddate timestamp_ntz, createdbyid string, lastmodifieddate timestamp_ntz,
        lastmodifiedbyid string, systemmodstamp timestamp_ntz, lastactivitydate date,
        donotcall boolean, hasoptedoutoffax boolean, lasttransferdate date, jigsaw string,
        jigsawcontactid string, cleanstatus string, companydunsnumber string,
        dandbcompanyid string, emailbouncedreason string, emailbounceddate timestamp_ntz,
        individualid string, pronouns string, genderidentity string, siccode__c string,
        productinterest__c string, primary__c string, currentgenerators__c string,
        numberoflocations__c bigint""",
    "opportunities": """
        id string, isdeleted boolean, accountid string, isprivate boolean, name string,
        description string, stagename string, stagesortorder bigint, amount decimal(18,2),
        probability double, expectedrevenue decimal(18,2), totalopportunityquantity double,
        closedate date, type string, nextstep string, leadsource string, isclosed boolean,
        iswon boolean, forecastcategory string, forecastcategoryname string,
        campaignid string, hasopportunitylineitem boolean, pricebook2id string,
        ownerid string, createddate timestamp_ntz, createdbyid string,
        lastmodifieddate timestamp_ntz, lastmodifiedbyid string,
        systemmodstamp timestamp_ntz, lastactivitydate date,
        laststagechangedate timestamp_ntz, fiscalyear bigint, fiscalquarter bigint,
        contactid string, primarypartneraccountid string, contractid string,
        lastamountchangedhistoryid string, lastclosedatechangedhistoryid string,
        deliveryinstallationstatus__c string, trackingnumber__c string,
        ordernumber__c string, currentgenerators__c string, maincompetitors__c string""",
    "opportunity_history": """
        id string, opportunityid string, createdbyid string, createddate timestamp_ntz,
        createddateforinsert timestamp_ntz, stagename string, amount decimal(18,2),
        expectedrevenue decimal(18,2), closedate date, probability double,
        fromforecastcategory string, forecastcategory string,
        prevforecastupdate timestamp_ntz, fromopportunitystagename string,
        prevopportunitystageupdate timestamp_ntz, validthroughdate timestamp_ntz,
        systemmodstamp timestamp_ntz, isdeleted boolean, prevamount decimal(18,2),
        prevclosedate date""",
    "pricebook_entries": """
        id string, pricebook2id string, product2id string, unitprice decimal(18,2),
        isactive boolean, usestandardprice boolean, createddate timestamp_ntz,
        createdbyid string, lastmodifieddate timestamp_ntz, lastmodifiedbyid string,
        systemmodstamp timestamp_ntz, isdeleted boolean, isarchived boolean""",
    "products": """
        id string, name string, productcode string, description string, isactive boolean,
        createddate timestamp_ntz, createdbyid string, lastmodifieddate timestamp_ntz,
        lastmodifiedbyid string, systemmodstamp timestamp_ntz, family string,
        externaldatasourceid string, externalid string, displayurl string,
        quantityunitofmeasure string, isdeleted boolean, isarchived boolean,
        stockkeepingunit string, type string, productclass string,
        sourceproductid string, sellerid string""",
    "users": """
        id string, username string, firstname string, lastname string,
        companyname string, division string, department string, title string,
        street string, city string, state string, postalcode string, country string,
        latitude double, longitude double, geocodeaccuracy string, email string,
        senderemail string, sendername string, signature string,
        stayintouchsubject string, stayintouchsignature string, stayintouchnote string,
        phone string, fax string, mobilephone string, alias string,
        communitynickname string, isactive boolean, issystemcontrolled boolean,
        timezonesidkey string, userroleid string, localesidkey string,
        receivesinfoemails boolean, receivesadmininfoemails boolean,
        emailencodingkey string, profileid string, usertype string, usersubtype string,
        startday bigint, endday bigint, languagelocalekey string, employeenumber string,
        delegatedapproverid string, managerid string, lastlogindate timestamp_ntz,
        lastpasswordchangedate timestamp_ntz, createddate timestamp_ntz,
        createdbyid string, lastmodifieddate timestamp_ntz, lastmodifiedbyid string,
        systemmodstamp timestamp_ntz, numberoffailedlogins bigint,
        suaccessexpirationdate timestamp_ntz, suorgadminexpirationdate timestamp_ntz,
        offlinetrialexpirationdate timestamp_ntz,
        wirelesstrialexpirationdate timestamp_ntz,
        offlinepdatrialexpirationdate timestamp_ntz, forecastenabled boolean,
        contactid string, accountid string, callcenterid string, extension string,
        federationidentifier string, aboutme string, loginlimit bigint,
        profilephotoid string, digestfrequency string,
        defaultgroupnotificationfrequency string, jigsawimportlimitoverride bigint,
        workspaceid string, sharingtype string, chatteradoptionstage string,
        chatteradoptionstagemodifieddate timestamp_ntz, bannerphotoid string,
        isprofilephotoactive boolean, individualid string, globalidentity string""",
    "user_roles": """
        id string, name string, parentroleid string, rollupdescription string,
        opportunityaccessforaccountowner string, caseaccessforaccountowner string,
        contactaccessforaccountowner string, forecastuserid string,
        mayforecastmanagershare boolean, lastmodifieddate timestamp_ntz,
        lastmodifiedbyid string, systemmodstamp timestamp_ntz, portalaccountid string,
        portaltype string, portalrole string, portalaccountownerid string""",
    "record_types": """
        id string, name string, modulenamespace string, description string,
        businessprocessid string, sobjecttype string, isactive boolean,
        createdbyid string, createddate timestamp_ntz, lastmodifiedbyid string,
        lastmodifieddate timestamp_ntz, systemmodstamp timestamp_ntz, isdeleted boolean""",
    "campaign_members": """
        id string, isdeleted boolean, campaignid string, leadid string, contactid string,
        status string, hasresponded boolean, firstrespondeddate date,
        createddate timestamp_ntz, createdbyid string, lastmodifieddate timestamp_ntz,
        lastmodifiedbyid string, systemmodstamp timestamp_ntz""",
    "solutions": """
        id string, isdeleted boolean, solutionnumber string, solutionname string,
        ispublished boolean, ispublishedinpublickb boolean, status string,
        isreviewed boolean, solutionnote string, caseid string, ownerid string,
        createddate timestamp_ntz, createdbyid string, lastmodifieddate timestamp_ntz,
        lastmodifiedbyid string, systemmodstamp timestamp_ntz, timesused bigint,
        ishtml boolean""",
}

# Name that the staging layer gives each table's record id.
ID_COLUMNS: dict[str, str] = {
    "accounts": "account_id",
    "campaigns": "campaign_id",
    "support_cases": "case_id",
    "case_history": "case_history_id",
    "contacts": "contact_id",
    "leads": "lead_id",
    "opportunities": "opportunity_id",
    "opportunity_history": "opportunity_history_id",
    "pricebook_entries": "pricebook_entry_id",
    "products": "product_id",
    "users": "user_id",
    "user_roles": "user_role_id",
    "record_types": "record_type_id",
    "campaign_members": "campaign_member_id",
    "solutions": "solution_id",
}

# Tables that not every extract holds. Only the jobs that need one read it.
OPTIONAL_TABLES = ("record_types", "solutions", "campaign_members")
RAW_TABLES: tuple[str, ...] = tuple(t for t in RAW_DDL if t not in OPTIONAL_TABLES)


def raw_schema(table: str) -> StructType:
    """The declared Spark schema of one raw table."""
    try:
        ddl = RAW_DDL[table]
    except KeyError:
        raise ValueError(f"unknown raw table {table!r}; known: {', '.join(RAW_TABLES)}") from None
    fields = []
    for item in re.split(r",(?![^(]*\))", ddl):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def raw_columns(table: str) -> list[str]:
    """Raw column names of one table, in source order."""
    return raw_schema(table).fieldNames()
